"""Near-duplicate documents by the overlap of their word sequences, exact at the threshold.

Similar documents are first put together: equal sets fall to one representative,
and documents that share a minimum hash are compared with the smallest of them.
The resulting groups, cut to a bounded size, form the columns of a token-group
matrix that has a token if any member has it. A document can only be similar to
a member of another group if the group's tokens cover enough of the document's
own, so only groups that pass this bound are opened and compared member by
member. Documents already connected are never compared again.

The matrix needs just the first quarter of each set, in an order that all sets
share: two similar sets always have several tokens in common there. Tokens that
are frequent in a sample come last in that order, which keeps lists short.
Before any two sets are read, their bit patterns are compared, which show that
most pairs differ in too many tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words
from reelstats.llm.components import connected_components

WORDS = 5
PERCENT = 80
HASHES = 12
GROUP_SIZE = 64
SHARED_PERCENT = 4
"""Part of a set that must turn up among the first tokens of a similar set, which list as many more."""
SAMPLE_PERCENT = 10
"""Part of the documents in which frequent tokens are looked for, so that lists stay as short however many there are."""
FREQUENT = 1_000_000
"""Frequent tokens kept, at most. They only steer the order and never the result."""


def shingle_sets(texts: words.Texts, length: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct runs of ``length`` words of each text; a shorter text is one run."""
    found = words.find_words(words.lower_ascii(texts))
    runs = words.window_keys(found.key, length)
    sets = []
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if high - low >= length:
            sets.append(np.unique(runs[low : high - length + 1]))
        else:
            sets.append(words.window_keys(found.key[low:high], high - low) if high > low else runs[:0])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    size = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(size, words.signed(np.concatenate([np.empty(0, np.uint64), *arrays])))


def _tokens(docs: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            yield pa.record_batch({"doc_id": texts.rows["doc_id"], "tokens": _lists(shingle_sets(texts))})

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, tokens array<long>")


def frequent_tokens(docs: DataFrame) -> np.ndarray:
    """Tokens that several documents of a sample share, sorted."""
    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(100)) < SAMPLE_PERCENT)
    counts = _tokens(some).select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")).filter("n > 2")
    return np.sort(counts.orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toArrow()["token"].to_numpy().view(np.uint64))


def bit_pattern(tokens: np.ndarray) -> np.ndarray:
    """The parity of the tokens that fall to each bit. Patterns differ in as many bits as the sets in tokens, at most."""
    bits = 64
    while bits < 2 * len(tokens):
        bits *= 2
    odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def fewest_shared(size: int) -> int:
    """How many tokens a set of this size shares with any similar set among the first ones of both."""
    return 1 + size * SHARED_PERCENT // 100


def enough_overlap(percent: int, n: str, least: str, most: str, overlap: str = "overlap") -> str:
    """SQL condition that ``overlap`` allows a set of n tokens to be similar to one of ``least`` to ``most`` tokens.

    Similar sets with x and y tokens share p / (1 + p) (x + y) of them, so few
    are missing from either set's first tokens, and the rest of these are in
    both lists. Sizes close to each other ask for more than ``fewest_shared``.
    """
    p = percent / 100
    both, front = p / (1 + p), p - SHARED_PERCENT / percent
    return (
        f"100 * ({overlap}) > {SHARED_PERCENT} * {n} AND "
        f"{overlap} + 1.1D > least({both}D * ({n} + {least}) - {front}D * {n}, {both}D * ({n} + {most}) - {front}D * {most})"
    )


def _sketches(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n (set size), digest (equal for equal sets), hashes, bits, and the set's first tokens.

    Two sets of which one has a fraction p of the other's tokens share at least
    k tokens among the first (1 - p) n + k of both. The set with n tokens lists
    k for n + n / 4, the size of the largest set that can be similar to it.
    """
    frequent = frequent_tokens(docs)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            sets = shingle_sets(texts)
            digests, hashes, bits, firsts = [], [], [], []
            for s in sets:
                mixed = words.mix(s)
                digests.append(int(mixed.sum(dtype=np.uint64).view(np.int64)))
                hashes.append(np.array([words.mix(mixed + np.uint64(i)).min() for i in range(HASHES)], np.uint64) if len(s) else s)
                late = np.zeros(len(s), bool)
                if len(frequent) and len(s):
                    late = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                front = len(s) - -(-percent * len(s) // 100) + fewest_shared(len(s) * 100 // percent)
                firsts.append(np.concatenate([s[~late], s[late]])[:front] if len(s) else s)
                bits.append(bit_pattern(s))
            yield pa.record_batch({
                "doc_id": texts.rows["doc_id"], "n": np.array([len(s) for s in sets], np.int64),
                "digest": np.array(digests, np.int64), "hashes": _lists(hashes),
                "bits": _lists(bits), "first": _lists(firsts),
            })

    schema = "doc_id long, n long, digest long, hashes array<long>, bits array<long>, first array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _similar(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets reach the threshold. Sets are read only if their bit patterns allow it."""
    side = lambda table, column, name: table.select(F.col("doc_id").alias(name), F.col(column).alias(f"of_{name}"))
    sized = lambda name: sketches.select(F.col("doc_id").alias(name), F.struct("n", "bits").alias(f"of_{name}"))
    folded = lambda x, other: (
        f"CASE WHEN size({x}) > size({other}) THEN zip_with(slice({x}, 1, size({other})), slice({x}, size({other}) + 1, size({other})), (p, q) -> p ^ q)"
        f" ELSE {x} END"
    )
    differ = f"aggregate(zip_with({folded('of_a.bits', 'of_b.bits')}, {folded('of_b.bits', 'of_a.bits')}, (p, q) -> bit_count(p ^ q)), 0, (s, x) -> s + x)"
    likely = (
        pairs.join(sized("a"), "a").join(sized("b"), "b")
        .filter(f"100 * least(of_a.n, of_b.n) >= {percent} * greatest(of_a.n, of_b.n)")
        .filter(f"{100 + percent} * {differ} <= {100 - percent} * (of_a.n + of_b.n)")
        .select("a", "b")
    )
    likely = tables.store(likely, "likely-pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = tables.store(_tokens(docs.join(needed, "doc_id", "left_semi")), "token-sets")
    return tables.store(
        likely.join(side(sets, "tokens", "a"), "a").join(side(sets, "tokens", "b"), "b")
        .withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
        .filter(100 * F.col("both") >= percent * (F.size("of_a") + F.size("of_b") - F.col("both")))
        .select("a", "b"),
        "links",
    )


def meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Documents and groups of other components that have one of the first tokens they must share: a row for each such token.

    ``placed`` has the first tokens of the documents, ``rest`` (how many there are
    from this one on), and the documents' sizes and groups. The second token
    that two sets share is followed by all their others but one. So tokens with too
    few behind them for that are not looked up, which are the frequent ones of a set
    that differs from all others in many tokens.
    """
    matrix = placed.groupBy("token", "component", "part").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("docs").alias("docs"), F.max("rest").alias("most_rest")
    )
    # of two components, the documents of the smaller one look for groups of the other
    return (
        placed.select("doc_id", "token", "rest", "n", F.col("component").alias("own"), F.col("docs").alias("own_docs")).join(matrix, "token")
        .filter(f"struct(own_docs, own) < struct(docs, component) AND 100 * n >= {percent} * least AND 100 * most >= {percent} * n")
        .filter(enough_overlap(percent, "n", "least", "most", "least(rest, most_rest) + 1"))
        .select("doc_id", "n", "own", "component", "part", "least", "most")
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Class of every document under links of at least ``percent`` Jaccard similarity: doc_id, n_shingles, component_id.

    The class is the smallest id that a chain of links reaches. Texts without
    words, null ones included, are linked with nothing. Rows without an id are
    left out; ids must not repeat.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    sketches = tables.store(_sketches(docs, percent), "sketches")
    equal = sketches.filter("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("doc_id"))
    equal = tables.store(equal, "distinct-sets")
    one_each = lambda table: table.join(equal.select("doc_id"), "doc_id", "left_semi")

    # documents that share a minimum hash, each with the smallest of them
    by_hash = one_each(sketches.select("doc_id", "hashes")).select("doc_id", F.posexplode("hashes").alias("i", "hash"))
    centre = by_hash.groupBy("i", "hash").agg(F.min("doc_id").alias("a"), F.count("*").alias("docs")).filter("docs > 1")
    near = by_hash.join(centre, ["i", "hash"]).filter("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = _similar(near, sketches, docs, percent)
    groups = connected_components(links)

    # tokens at the front of more than one set
    by_token = sketches.select("doc_id", F.size("first").alias("listed"), F.posexplode("first").alias("place", "token"))
    by_token = by_token.select("doc_id", "token", (F.col("listed") - F.col("place")).alias("rest")).repartition("token")
    shared = by_token.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("token")
    postings = tables.store(one_each(by_token.join(shared, "token")), "postings")

    # the token-group matrix, and the groups that hold enough of a document's tokens
    members = equal.select("doc_id", "n").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = members.groupBy("component").agg(F.count("*").alias("docs"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / GROUP_SIZE))
    members = tables.store(members.join(sizes, "component").withColumn("part", part), "members")
    group = ["component", "part"]
    placed = postings.join(members, "doc_id")
    # two shared tokens, or one if that is enough for the size, make a candidate
    met = tables.store(
        meetings(placed, percent).groupBy("doc_id", "n", "own", *group).agg(F.count("*").alias("met"), F.min("least").alias("least"), F.max("most").alias("most"))
        .filter(f"met > 1 OR {SHARED_PERCENT} * n < 100").drop("met"),
        "candidate-groups",
    )
    held = placed.join(met.select(*group).distinct(), group, "left_semi").groupBy(*group).agg(F.collect_set("token").alias("held"))
    qualified = tables.store(
        met.join(sketches.select("doc_id", "first"), "doc_id").join(held, group)
        .withColumn("overlap", F.size(F.array_intersect("first", "held")))
        .filter(enough_overlap(percent, "n", "least", "most")).select("doc_id", "n", "own", *group, "overlap"),
        "qualified-groups",
    )

    def linked(groups: DataFrame) -> DataFrame:
        """Links of documents with the members of the groups they open."""
        pairs = (
            groups.join(members.select(F.col("doc_id").alias("other"), F.col("n").alias("size"), *group), group)
            .filter(f"100 * least(n, size) >= {percent} * greatest(n, size)").filter(enough_overlap(percent, "n", "size", "size"))
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        )
        return _similar(pairs, sketches, docs, percent)

    # one link joins a document to a whole component, so its likeliest group comes first, and the others only if that had none
    likeliest = qualified.groupBy("doc_id", "n", "component").agg(F.max(F.struct("overlap", "part")).alias("best")).select("doc_id", "n", "component", "best.*")
    links = links.unionByName(linked(likeliest))
    classes = connected_components(links)
    class_of = lambda column: classes.select(F.col("node").alias(column), F.col("component").alias(f"{column}_class"))
    apart = (
        qualified.join(likeliest, ["doc_id", *group], "left_anti")
        .join(class_of("own"), "own", "left").join(class_of("component"), "component", "left")
        .filter("coalesce(own_class, own) <> coalesce(component_class, component)")
    )
    links = links.unionByName(linked(apart))
    classes = connected_components(links)
    return (
        sketches.select("doc_id", "n", "digest")
        .join(equal.withColumnRenamed("doc_id", "first"), ["n", "digest"], "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(tables.documents(spark, folder))

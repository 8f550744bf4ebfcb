"""Neighbours of movies within two blocks of ratings, and the size of stored files."""

import numpy as np
import pandas as pd
import pytest

from reelstats.operators import layout


def test_a_task_sorts_a_small_file():
    assert layout.files_for(3_200_000_000) >= 90

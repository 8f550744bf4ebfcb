"""Jobs that read the stored tables from a folder and run one analysis each."""

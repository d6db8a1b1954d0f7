"""Jobs that read a folder of billing tables and run one or more billing steps."""

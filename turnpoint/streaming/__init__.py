"""Jobs that incrementally update stored tables as files arrive.

Each run processes the data added since the previous run, then stops. Use the same ``output_dir``
across runs, since it holds the tables and streaming checkpoints.
"""

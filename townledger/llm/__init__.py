"""Text preprocessing jobs for language model training. Nothing else in the library depends on them.

Each module implements one operator. Most end with a ``(spark, data_dir)`` entry point that applies it to a whole table.
"""

"""Writers for outputs whose file names or formats Spark's built-in writers do not support."""

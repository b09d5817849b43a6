"""DataFrame operators that Spark lacks, or whose naive implementation does not scale to large or skewed data."""

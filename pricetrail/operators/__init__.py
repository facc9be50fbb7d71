"""Generic DataFrame operators that Spark lacks or whose built-in versions fail on skewed keys."""

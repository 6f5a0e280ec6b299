"""DataFrame operators that Spark either lacks or does not provide in a skew-tolerant form."""

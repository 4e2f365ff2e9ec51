"""Incremental versions of the scoring and retweet jobs over streamed input."""

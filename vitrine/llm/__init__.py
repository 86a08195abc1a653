"""Operators that prepare text for training language models: deduplication,
quality rules and classifiers, decontamination, tokenization, chat formatting,
web archives and sharding.  Nothing else in the library depends on them."""

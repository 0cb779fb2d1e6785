"""Operators that prepare a text corpus for training language models: quality
rules, duplicate removal, decontamination, mixing, sharding, web archives and
page text, and models that score documents."""

"""Preparation of language-model training data: quality filters, line and
near-duplicate removal, tokenising, packing, token files, web archives, chat
formatting and nearest-neighbour search, as Spark jobs over whole tables."""

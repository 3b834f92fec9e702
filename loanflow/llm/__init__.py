"""Preparing text corpora for language-model training: near copies, quality and
toxicity scores, page text, contamination, secrets, chat formatting, packing."""

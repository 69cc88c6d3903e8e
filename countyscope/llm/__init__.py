"""Preparing text corpora for language-model training: filter, deduplicate, mix and tokenize.

This subpackage is optional. It uses the library's general helpers, and nothing else imports it.
"""

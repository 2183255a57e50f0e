"""Operators for preparing text corpora: filtering, de-duplication, scoring,
language identification, tokenisation and chat formatting."""

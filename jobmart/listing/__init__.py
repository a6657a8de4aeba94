"""Posting search: single-page queries, bulk pagination and similar postings."""

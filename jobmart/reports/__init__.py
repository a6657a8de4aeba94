"""Labour-market reports on the stored tables.

Label comparison is sensitive to case, accents and whitespace; the empty string is a valid label.
Expired postings are included. Ties are broken by label, so top-N results are deterministic.
"""

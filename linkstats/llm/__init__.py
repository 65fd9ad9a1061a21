"""Training-data preparation: text filters, extraction, near-duplicates, search and mixing."""

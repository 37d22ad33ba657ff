"""Operators for preparing large text corpora: tokens, duplicates, quality, secrets, licences, packing and archives."""

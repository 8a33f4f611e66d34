"""Operators that prepare text for training language models: deduplication,
quality filtering, personal data, licences, decontamination, scoring, chat
formatting, packing and web archives."""

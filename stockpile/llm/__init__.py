"""Operators that prepare text corpora for language-model training: de-duplication, decontamination,
filtering, token counts, encoding, scoring and web-archive assembly."""

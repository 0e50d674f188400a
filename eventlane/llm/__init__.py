"""Operators for preparing language-model training data: archives, language
and quality models, near-duplicate joins, sharding, token counts, packing,
conversation threading and benchmark decontamination."""

"""Text preprocessing for language-model training: filter, deduplicate, redact, score, tokenize, pack and shard.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Each row is a
separate document, even if its id is null or duplicated, and null text is treated as empty. When an
operator passes other input columns through, output columns overwrite input columns of the same name.
"""

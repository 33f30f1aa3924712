"""Text corpus preprocessing for language model training: scans, filters, deduplication, packing.

Unless documented otherwise, each operator takes a DataFrame with a string column ``text`` (plus a
bigint ``doc_id`` where required) and returns the same rows with its result columns added. Null text
is treated as empty, texts are never truncated, duplicate rows are preserved, and empty input gives
empty output. Other columns pass through, but a result column overwrites any with the same name.
"""

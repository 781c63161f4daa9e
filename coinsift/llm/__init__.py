"""Text corpus preparation for language-model training: filter, deduplicate, score, pack, shard.

Document operators read the columns `doc_id` (an integer) and `text`. Other columns are ignored or
passed through, regardless of their names. `jobs` applies each operator to a directory of tables.
"""

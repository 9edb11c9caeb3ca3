"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

This subpackage is optional, and nothing else in dawncast imports it. Each operator has its own module;
:mod:`dawncast.llm.queries` applies them to a folder of tables.
"""

"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

*Documents* are rows with an integer ``doc_id`` and a ``text`` column. A *word* is a sequence of characters other than
the six ASCII whitespace characters. Unless an operator documents otherwise:

- Null text is treated as empty, and empty input produces an empty result.
- Texts are never chunked, so several copies of each must fit in task memory.
- Ids may be null or duplicated. Every row gets a result, and rows with the same id and text get the same result.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

from gleanery.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

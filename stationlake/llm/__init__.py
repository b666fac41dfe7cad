"""Filter, deduplicate, mix and pack a text corpus for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as an empty string, and a null id is a valid id.
- Every input row is a document. Ids, texts or both may be duplicated.
- Other columns pass through, and a result column replaces an input column of the same name.
- Empty input produces empty output.
- Texts are processed whole, so task memory scales with the longest text.
"""

from stationlake.session import register_module_by_value

register_module_by_value(__name__)

"""Text corpus preparation for language model training.

``tillwise.llm.jobs`` defines one runnable job per operator:

- filtering and scoring: ``language``, ``lm_scoring``;
- document deduplication: ``simhash``, ``imatch``, ``embedding_dedup``;
- passage deduplication: ``sentence_spans``, ``suffix_dedup``;
- training set construction: ``mixing``, ``bpe``, ``token_shards``.

Operators read only the columns they reference, so other columns may have any name.
"""

from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

"""Tests that piecewise tokenization matches whole-text token IDs for any byte-level vocabulary."""

from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from acrewise.llm.tokenization import BatchTokenizer, load_vocabulary


def test_token_ids_are_independent_of_next_text_in_batch(tmp_path):
    # Synthetic vocabulary that merges whitespace runs, as vocabularies for source code do.
    merges = list(product("ĠĊa'", repeat=2))
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    reference_tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    path = str(tmp_path / "tokenizer.json")
    reference_tokenizer.save(path)

    texts = ["".join(chars) for n in range(6) for chars in product(" \na's", repeat=n)]
    expected = [reference_tokenizer.encode(text).ids for text in texts]
    ids, lengths = BatchTokenizer(load_vocabulary(path)).encode(pa.array(texts))
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]

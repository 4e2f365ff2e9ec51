"""Words of text batches as numbers, for operators that work on arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hedonic.llm.tokens import unsliced


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct ``words``, the place in them of every word of the texts, and the offsets of each text.

    Words are runs without ASCII white space; ``lower`` lower-cases A-Z first. A
    null text has no words.
    """
    texts = unsliced(pc.fill_null(texts.cast(pa.large_string()), ""))
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = pc.dictionary_encode(pieces.flatten())
    codes, ends = coded.indices.to_numpy(), pieces.offsets.to_numpy()
    # White space at either end of a text leaves an empty piece.
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    return coded.dictionary, codes[real], np.concatenate([[0], np.cumsum(real)])[ends]

"""TF-IDF vectorization of an Arrow batch of term lists, shared by training and scoring."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_tfidf_vectors(
    terms: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> list[pa.Array]:
    """Return sorted vocabulary indices and L2-normalized TF-IDF weights for each term list.

    Out-of-vocabulary terms are ignored.
    """
    term_idx = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    flat_idx = terms.value_parent_indices().to_numpy() * len(vocabulary) + term_idx
    flat_idx, term_freqs = np.unique(flat_idx[term_idx >= 0], return_counts=True)
    row_idx, term_idx = np.divmod(flat_idx, len(vocabulary))

    weights = term_freqs * idf[term_idx]
    weights /= np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
    offsets = np.searchsorted(row_idx, np.arange(len(terms) + 1))
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (term_idx.astype(np.int32), weights)
    ]

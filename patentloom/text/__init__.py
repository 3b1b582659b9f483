"""Text analysis of patent abstracts: keyword trends and CPC section classification."""

"""Models trained on pair scores: embeddings, hierarchy, category inference and score imputation."""

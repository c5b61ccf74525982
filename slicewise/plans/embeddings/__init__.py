"""Quality metrics for embeddings produced by a contrastive encoder."""

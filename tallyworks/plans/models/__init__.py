"""Classification, clustering and regression on numeric samples, images and embeddings."""

"""Customer segmentation: training, evaluation and reports for the k-means model on amount and category."""

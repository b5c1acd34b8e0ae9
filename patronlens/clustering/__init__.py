"""Customer clustering on a few scaled features: k-means, average linkage and silhouette scores.

All three aggregate the full dataset, without sampling, into a bounded set of cells with weights and means.
"""

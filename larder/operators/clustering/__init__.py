"""K-means over sparse customer vectors.

MLlib's estimator runs one start (initialization) per pass over the data, samples its initial
centres per partition and cannot warm-start from existing assignments. Here all starts share each
pass, and the result depends only on the data, not on its partitioning.
"""

"""Main content extraction for web pages.

Pages are parsed into trees of block elements and text blocks (:mod:`dom`). Gradient-boosted trees (:mod:`boosting`)
score each node from its :mod:`features`, and a decoding pass over each page's tree selects the highest-scoring
consistent set of nodes (:mod:`extract`).
"""

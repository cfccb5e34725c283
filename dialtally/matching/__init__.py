"""Entity resolution for people and companies that appear under different ids or spellings.

Records that share a match key are linked to one representative of that key rather than pairwise, so the number
of edges is linear in the number of records instead of quadratic.
"""

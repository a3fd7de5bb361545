"""DataFrame-to-DataFrame transformations.

Operators are independent of input and output locations. Most are lazy; those that need a size or
reuse an intermediate result eagerly materialize it to a scratch table.
"""

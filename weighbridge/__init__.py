"""weighbridge: daily operations reporting for a distributor that sells goods by weight.

Every report is a lazy composition of DataFrame transformations. Plans live in
``weighbridge.plans``; the operators, column functions, sources and streams
they are built from live in the sibling packages.
"""

__version__ = "0.1.0"

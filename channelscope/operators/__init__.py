"""DataFrame -> DataFrame operators: response flattening, channel selection,
playlist limits, features, cleaning, surrogate keys, the star schema and the
analyses.
"""

"""Default parameters for the predefined queries."""

from outskirts.arguments import FrequentItemParams

# An outlier has fewer than MIN_NEIGHBORS other points strictly closer than DISTANCE.
DISTANCE = 1.0
MIN_NEIGHBORS = 5

# Clustering selects NUM_CENTERS centers from a coreset built over BUCKETS buckets.
NUM_CENTERS = 50
BUCKETS = 64

# Each port is treated as a separate stream.
STREAM_KEYS = ["port"]
ACCURACY = FrequentItemParams(phi=0.05, epsilon=0.02, delta=0.1)

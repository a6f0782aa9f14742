"""A collision-counting LSH index for maximum inner product search over one shard of vectors.

See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search"
(2015). Each hash function is one random projection, kept as a sorted array. A vector collides with
a query if it lies in a window centred on the query's own projection. Widening the windows is
equivalent to rehashing with wider buckets, without rebuilding the index (virtual rehashing). Only
vectors that reach the collision threshold are verified with an exact inner product.

An extra coordinate maps all vectors onto a sphere, which reduces maximum inner product search to
nearest neighbour search (Neyshabur and Srebro, 2015).
"""

import math

import numpy as np

# Must be a power of two for the adder tree that counts collisions.
NUM_PROJECTIONS = 128
# Half-width of a query window, as a multiple of the search radius.
BUCKET_HALF_WIDTH = 1.6
MIN_RADIUS = 0.05
RADIUS_GROWTH = 1.1
PILOT_QUERIES = 12
# Number of blocks per sorted projection. Windows are rounded outwards to block boundaries.
STEPS = 128

_COLLISION_PROBABILITY = math.erf(BUCKET_HALF_WIDTH / math.sqrt(2))
# One standard deviation below the expected collision count at exactly the search radius.
COLLISION_THRESHOLD = math.floor(
    NUM_PROJECTIONS * _COLLISION_PROBABILITY
    - math.sqrt(NUM_PROJECTIONS * _COLLISION_PROBABILITY * (1 - _COLLISION_PROBABILITY))
)

SearchResult = tuple[np.ndarray, np.ndarray]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each vector with ``query``.

    Unlike a matrix product, this rounds identical vectors identically regardless of row position.
    """
    return (vectors * query).sum(axis=1)


def _random_projections(dimensions: int) -> np.ndarray:
    """Generate random directions in orthogonal groups to reduce collision count variance."""
    rng = np.random.default_rng(dimensions)
    group_size = min(dimensions, NUM_PROJECTIONS)
    groups = [
        np.linalg.qr(rng.normal(size=(dimensions, group_size)))[0].T
        for _ in range(math.ceil(NUM_PROJECTIONS / group_size))
    ]
    return np.concatenate(groups)[:NUM_PROJECTIONS] * math.sqrt(dimensions)


def threshold_bitmaps(bitmaps: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitmaps, using a bit-sliced adder tree."""
    bit_planes = [bitmaps]
    while (half := len(bit_planes[0]) // 2) > 0:
        sums, carry = [], np.uint64(0)
        for plane in bit_planes:
            left, right = plane[:half], plane[half:]
            partial_sum = left ^ right
            sums.append(partial_sum ^ carry)
            carry = left & right | partial_sum & carry
        bit_planes = [*sums, carry]
    mask = ~np.zeros_like(bitmaps[0])
    for bit, (plane,) in enumerate(bit_planes):
        mask = plane & mask if threshold >> bit & 1 else plane | mask
    return mask


class CollisionIndex:
    """LSH index over finite, non-zero vectors. ``verified`` counts the inner products computed."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.verified = vectors, 0
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled * scaled).sum(axis=1)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.points = augmented / math.sqrt(squared_norms.max())
        self.directions = _random_projections(self.points.shape[1])
        projected = self.directions @ self.points.T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)

        # Store a prefix bitmap per projection and block boundary; the XOR of two gives a window.
        self.step = math.ceil(len(vectors) / STEPS)
        self.before = np.zeros(
            (NUM_PROJECTIONS, STEPS + 1, math.ceil(len(vectors) / 64)), np.uint64
        )
        next_block = np.arange(len(vectors)) // self.step + 1
        multi_idx = np.arange(NUM_PROJECTIONS)[:, None], next_block, order >> 6
        flat_idx = np.ravel_multi_index(multi_idx, self.before.shape).ravel()
        np.add.at(
            self.before.ravel(), flat_idx, (1 << (order & 63)).view(np.uint64).ravel()
        )
        np.cumsum(self.before, axis=1, out=self.before)

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmap per query of the vectors that reach the collision threshold."""
        half_width = BUCKET_HALF_WIDTH * radii
        pairs = list(zip(self.sorted, centres))
        low = np.array(
            [np.searchsorted(values, centre - half_width) for values, centre in pairs]
        )
        high = np.array(
            [
                np.searchsorted(values, centre + half_width, "right")
                for values, centre in pairs
            ]
        )
        low = low // self.step
        high = -(-high // self.step)
        num_words = self.before.shape[2]
        proj_idx = np.arange(NUM_PROJECTIONS)[:, None]
        candidates = np.empty((len(radii), num_words), np.uint64)
        batch_size = max(512 // num_words, 1)
        for start in range(0, len(radii), batch_size):
            batch = slice(start, start + batch_size)
            windows = (
                self.before[proj_idx, high[:, batch]]
                ^ self.before[proj_idx, low[:, batch]]
            )
            candidates[batch] = threshold_bitmaps(windows, COLLISION_THRESHOLD)
        return candidates

    def search(self, queries: np.ndarray, k: int) -> list[SearchResult]:
        """Return each query's top ``k`` rows and inner products, best first, with ties by row.

        A few pilot queries start at the minimum radius. The rest skip the radii that were too
        small for most pilots, which can only enlarge their candidate sets.
        """
        pilot_results, radii = self._widen(queries[:PILOT_QUERIES], k, MIN_RADIUS)
        start_radius = max(np.quantile(radii, 0.25), MIN_RADIUS)
        return pilot_results + self._widen(queries[PILOT_QUERIES:], k, start_radius)[0]

    def _widen(
        self, queries: np.ndarray, k: int, start_radius: float
    ) -> tuple[list[SearchResult], np.ndarray]:
        """Expand each query's radius until it contains the top ``k`` verified candidates."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        centres = self.directions[:, :-1] @ unit_queries.T

        results = [(np.zeros(0, np.intp), np.zeros(0))] * len(queries)
        seen = np.zeros((len(queries), self.before.shape[2]), np.uint64)
        radius = np.full(len(queries), start_radius)
        kth_distance = np.full(len(queries), np.inf)
        active = np.arange(len(queries))
        while len(active):
            candidates = (
                self._frequent(centres[:, active], radius[active]) & ~seen[active]
            )
            seen[active] |= candidates
            has_candidates = candidates.any(axis=1)
            for query, bitmap in zip(
                active[has_candidates], candidates[has_candidates]
            ):
                new_rows = np.flatnonzero(
                    np.unpackbits(bitmap.view(np.uint8), bitorder="little")
                )
                self.verified += len(new_rows)
                new_scores = inner_products(self.vectors[new_rows], queries[query])
                rows = np.append(results[query][0], new_rows)
                scores = np.append(results[query][1], new_scores)
                top_k = np.lexsort((rows, -scores))[:k]
                results[query] = rows[top_k], scores[top_k]
                if len(top_k) == min(k, len(self.vectors)):
                    cosine = self.points[rows[top_k[-1]], :-1] @ unit_queries[query]
                    kth_distance[query] = math.sqrt(max(2 - 2 * cosine, 0))
            active = active[kth_distance[active] > radius[active]]
            radius[active] = np.minimum(
                radius[active] * RADIUS_GROWTH, kth_distance[active]
            )
        return results, kth_distance

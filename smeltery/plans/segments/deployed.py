"""The four-segment production model, used by reports until it is retrained."""

from smeltery.plans.segments.features import FeatureSpace, sort_categories
from smeltery.plans.segments.model import Centroid, SegmentModel

# Mean amount and dominant category for segments 1 to 4.
_SEGMENT_CENTRES = (
    (593.76, "Home"),
    (1047.95, "Electronics"),
    (220.55, "Beauty"),
    (774.34, "Automotive"),
)
# The model's category vocabulary, and the standard deviation used to scale amounts.
_CATEGORIES = sort_categories(
    ("Electronics", "Beauty", "Sports", "Home", "Apparel", "Automotive")
)
_AMOUNT_STDDEV = 350.0
# Centroid coordinates for the dominant category and for every other category.
_FAVOURITE_SHARE, _OTHER_SHARE = 0.5, 0.1

# The training mean was not recorded, but it does not affect distances.
DEPLOYED_MODEL = SegmentModel(
    FeatureSpace(mean=0.0, deviation=_AMOUNT_STDDEV, categories=_CATEGORIES),
    tuple(
        Centroid(
            amount,
            tuple(
                _FAVOURITE_SHARE if category == dominant else _OTHER_SHARE
                for category in _CATEGORIES
            ),
        )
        for amount, dominant in _SEGMENT_CENTRES
    ),
)

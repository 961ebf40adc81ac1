"""DataFrame-to-DataFrame operators: parsing, geocoding, counting, ranking, sketches."""

from geotally.operators.counting import (
    count_by,
    country_tag_counts,
    merge_partial_counts,
    tokenize,
    word_counts,
)
from geotally.operators.geo import (
    bbox_join,
    box_cells,
    box_overlap_pairs,
    box_quality,
    country_lookup,
    ranked_boxes,
    reverse_geocode,
)
from geotally.operators.photos import (
    explode_tags,
    guarded_failures,
    guarded_lines,
    lenient_lines,
    line_category,
    parse_photo_lines,
    with_coordinates,
)
from geotally.operators.ranking import parse_k, top_k_per_group
from geotally.operators.sizing import broadcast_if_bounded

__all__ = [
    "bbox_join",
    "box_cells",
    "box_overlap_pairs",
    "box_quality",
    "broadcast_if_bounded",
    "count_by",
    "country_lookup",
    "country_tag_counts",
    "explode_tags",
    "guarded_failures",
    "guarded_lines",
    "lenient_lines",
    "line_category",
    "merge_partial_counts",
    "parse_k",
    "parse_photo_lines",
    "ranked_boxes",
    "reverse_geocode",
    "tokenize",
    "top_k_per_group",
    "with_coordinates",
    "word_counts",
]

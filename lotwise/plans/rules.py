"""The plant's rule sets: which features of which tables and stage frames get bounds.

Every feature uses IQR (k 1.5) and MAD (k 3.5) with the lower bound clamped to
zero, except where noted: some count-like features use a z-score (k 3.0) in
place of MAD, and yields (which may legitimately be negative) are unclamped.
"""

from __future__ import annotations

from lotwise.operators.bounds import Rule, dedupe

IQR_K, MAD_K, Z_K = 1.5, 3.5, 3.0


def _pair(dataset: str, feature: str, second: str = "mad", non_negative: bool = True) -> list[Rule]:
    k = MAD_K if second == "mad" else Z_K
    return [Rule(dataset, feature, "iqr", IQR_K, non_negative),
            Rule(dataset, feature, second, k, non_negative)]


# Stage-table features: (table, feature, second strategy).
_TABLE_FEATURES = [
    ("grn_items", "quantity", "mad"), ("grn_items", "count", "mad"),
    ("grn_items", "received_boxes", "mad"), ("grn_items", "soft_percentage", "mad"),
    ("grn_items", "boxes", "mad"), ("grn_items", "antibiotic_test", "mad"),
    ("grn_items", "fungus_percentage", "mad"),
    ("pp_grading", "crate_weight", "mad"),
    ("pp_grading_grades", "count", "mad"), ("pp_grading_grades", "uniformity_ratio", "mad"),
    ("pp_grading_readings", "count", "mad"), ("pp_grading_readings", "weight", "mad"),
    ("pp_grading_readings", "crates", "z_score"),
    ("pp_soaking_lot", "count", "mad"),
    ("pp_soaking", "soak_time", "mad"), ("pp_soaking", "crate_weight", "mad"),
    ("pp_soaking", "soakin_count", "mad"), ("pp_soaking", "actual_soaking_time_in_minutes", "mad"),
    ("pp_soaking_readings", "weight", "mad"), ("pp_soaking_readings", "crates", "z_score"),
    ("pp_soaking_temperature", "temperature", "mad"),
    ("pp_cooking_lot", "count", "mad"),
    ("pp_cooking", "cooking_temp", "z_score"), ("pp_cooking", "chilling_temp", "z_score"),
    ("pp_cooking_readings", "temperature", "mad"), ("pp_cooking_readings", "temperature_type", "mad"),
    ("pp_cooking_readings", "temperature_fault", "mad"),
    ("pp_packing", "net_weight", "mad"), ("pp_packing", "min_weight", "mad"),
    ("pp_packing", "no_of_pouches", "mad"), ("pp_packing", "pouch_weight", "mad"),
    ("pp_packing", "min_glaze", "mad"), ("pp_packing", "max_glaze", "mad"),
    ("pp_packing_master_readings", "weight", "mad"),
    ("pp_packing_master_readings", "weight_limit", "mad"),
    ("pp_packing_glazing_reading", "frozen_weight", "mad"),
    ("pp_packing_glazing_reading", "de_glazed_weight", "mad"),
    ("pp_packing_glazing_reading", "glaze_percentage", "mad"),
    ("pp_packing_glazing_reading", "duration", "mad"),
]

TABLE_RULES: list[Rule] = dedupe(r for t, f, s in _TABLE_FEATURES for r in _pair(t, f, s))

# Stage-yield frame features: (frame, feature, clamped lower bound).
_YIELD_FEATURES = [
    ("grn_grading_yield_data", "indent_count", True),
    ("grn_grading_yield_data", "indent_quantity", True),
    ("grn_grading_yield_data", "indent_yield", False),
    ("grn_grading_yield_data", "grn_quantity", True),
    ("grn_grading_yield_data", "grn_count", True),
    ("grn_grading_yield_data", "grading_yield", False),
    ("grn_grading_yield_data", "hl_weight", True),
    ("grn_grading_yield_data", "hon_count", True),
    ("grn_grading_yield_data", "hon_weight", True),
    ("soaking_yield_data", "grading_yield", False),
    ("soaking_yield_data", "grading_net_weight", True),
    ("soaking_yield_data", "grn_quantity", True),
    ("soaking_yield_data", "grading_count", True),
    ("soaking_yield_data", "grading_weight", True),
    ("soaking_yield_data", "soaking_cnt", True),
    ("soaking_yield_data", "soaking_weight", True),
    ("soaking_yield_data", "soaking_yield", False),
    ("packing_yield_data", "soak_weight", True),
    ("packing_yield_data", "pak_wt", True),
    ("packing_yield_data", "pack_yield", True),
]

# Cooking set points join the soaking frame only when cooking tables exist;
# they use a z-score in place of MAD, unclamped.
_YIELD_Z_FEATURES = [
    ("soaking_yield_data", "cooking_temp", False),
    ("soaking_yield_data", "chilling_temp", False),
]

YIELD_RULES: list[Rule] = dedupe(
    [r for d, f, nn in _YIELD_FEATURES for r in _pair(d, f, "mad", nn)]
    + [r for d, f, nn in _YIELD_Z_FEATURES for r in _pair(d, f, "z_score", nn)])

YIELD_STAGES = ("grn_grading_yield_data", "soaking_yield_data", "packing_yield_data")
# Accepted by the report's interface but without a frame of its own.
UNBUILT_STAGES = ("cooking_yield_data",)


def features_of(rules: list[Rule], dataset: str) -> list[str]:
    """Features of one dataset, in rule order."""
    return list(dict.fromkeys(r.feature for r in rules if r.dataset == dataset))

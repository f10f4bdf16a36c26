import pytest

from foldsafe.plans import survey

from .conftest import assert_same_rows, sf_dir

CASES = [
    ("read_survey_bundle", ["split", "id"]),
    ("freeze_sealed_folds", ["id"]),
    ("profile_columns", ["column_name"]),
    ("check_train_test_alignment", ["problem", "id"]),
    ("budget_consistency_check", ["split"]),
    ("audit_overlap", ["check_name"]),
    ("missing_budget_features", ["id"]),
    ("exact_value_categories", ["id"]),
    ("impute_median", ["split", "id"]),
    ("frequency_encode", ["id"]),
    ("target_encode_apply", ["id"]),
    ("cross_fit_target_encode", ["outer_fold", "id"]),
    ("auto_target_encode", ["outer_fold", "id"]),
    ("one_hot_low_cardinality", ["id", "feature", "level"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, name, key, scale):
    root = sf_dir(scale)
    df = getattr(survey, name)(spark, root)
    assert_same_rows(df, getattr(survey, name.upper() + "_SQL"), root, key)

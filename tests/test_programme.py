import math

import pytest

from quarry.functions.distributions import t_two_sided_p_value
from quarry.plans import programme
from quarry.sources.headers import repair_names
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_table_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(programme.survey_attendance_clean(spark, root), programme.SURVEY_ATTENDANCE_CLEAN_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_matches_sql_except_p(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = programme.programme_evaluation(spark, root).drop("p_value")
    assert_same(got, programme.PROGRAMME_EVALUATION_SQL, root)


def test_t_p_values():
    # Reference values of the two-sided Student's t tail probability.
    assert math.isclose(t_two_sided_p_value(2.0, 10), 0.0733880347707, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p_value(-2.228138851986, 10), 0.05, rel_tol=1e-8)
    assert math.isclose(t_two_sided_p_value(0.0, 5), 1.0)
    assert math.isclose(t_two_sided_p_value(12.706204736, 1), 0.05, rel_tol=1e-7)


def test_slope_t_equals_r_t(spark, data_root):
    out = programme.programme_evaluation(spark, f"{data_root}/sf0.01").collect()
    for r in out:
        if r.r is not None:
            t_r = r.r * math.sqrt((r.n - 2) / (1 - r.r ** 2))
            assert math.isclose(t_r, r.t, rel_tol=1e-7)
            assert math.isclose(r.slope / r.slope_se, r.t, rel_tol=1e-7)


def test_cleaning_rules(spark):
    # Invented participants for the test.
    survey = spark.createDataFrame(
        [("Ann", "14 years 3 months", " female ", "White British", "01/02/2015") + ("n/a",) * 21 + (" 7 ",),
         ("Ann", "14 years 3 months", " female ", "White British", "01/02/2015") + ("n/a",) * 21 + (" 7 ",),
         ("Bo", "", "M", "", "02/02/2015") + ("",) * 22,
         ("Cy", None, "x", None, "03/02/2015") + ("3",) * 22],
        ", ".join(f"`{c}` string" for c in ["name", "age", "gender", "ethnicity", "first_attended"]
                  + programme.SURVEY_SCORE_COLUMNS))
    att = spark.createDataFrame([("Ann", "01/02/2015", 3, "25:10:59"), ("Bo", "02/02/2015", None, "1:0:0"),
                                 ("Dee", "09/09/2016", 2, "0:45:00")],
                                "name string, first_attended string, number_attended int, hours_attended string")
    rows = {r.name: r for r in programme.clean_participants(survey, att).collect()}
    assert set(rows) == {"Ann", "Dee"}
    ann = rows["Ann"]
    assert (ann.age, ann.gender, ann.ethnicity, ann.qualifications, ann.minutes) == (14, "Female", "White", 7.0, 1510)
    assert ann.rosenberg_base is None
    assert rows["Dee"].gender is None and rows["Dee"].minutes == 45


def test_repair_names():
    # Made-up messy headers.
    got = repair_names(["Name", "", "", "Age.1", "name", "1st", "a b"])
    assert got == ["Name", "X", "X_1", "Age_1", "name_1", "X1st", "a_b"]
    assert len({g.lower() for g in got}) == len(got)

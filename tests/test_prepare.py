from cutpoint.operators import prepare


def test_filters_and_missing(spark):
    rows = [(1, "Bronx", "Cycle Inspection / Initial Inspection", 12.0, -73.9, 40.7),
            (2, None, "Cycle Inspection / Re-inspection", None, 0.0, 40.7),
            (3, "0", None, 30.0, None, None),
            (4, "Queens", "Pre-permit / Initial Inspection", 5.0, -73.8, 40.6)]
    df = spark.createDataFrame(rows, "id int, boro string, itype string, score double, lon double, lat double")
    assert [r.id for r in prepare.filter_levels(df, "boro", deny=["0"]).collect()] == [1, 4]
    assert [r.id for r in prepare.filter_levels(df, "boro", deny=["0"], keep_null=True).collect()] == [1, 2, 4]
    assert [r.id for r in prepare.filter_levels(df, "boro", allow=["Bronx", "Queens"]).collect()] == [1, 4]
    assert [r.id for r in prepare.filter_text(df, "itype").collect()] == [1, 4]
    assert [r.id for r in prepare.filter_range(df, "score", 5, 12).collect()] == [1, 4]
    assert [r.id for r in prepare.valid_coordinates(df, "lon", "lat").collect()] == [1, 4]
    assert [r.id for r in prepare.drop_missing(df, ["score"]).collect()] == [1, 3, 4]
    assert [r.score for r in prepare.fill_missing(df, ["score"], 0.0).collect()] == [12.0, 0.0, 30.0, 5.0]


def test_transforms(spark):
    df = spark.createDataFrame([("Thai", 70.0, 2020), ("Pizza", -3.0, 2015), ("Other", None, None)], "cuisine string, score double, year int")
    out = prepare.recode(df, "cuisine", {"Thai": "South & Southeast Asian", "Pizza": "Dish-Type"}, "group").collect()
    assert [r.group for r in out] == ["South & Southeast Asian", "Dish-Type", None]
    assert [r.score for r in prepare.clip_values(df, "score", 0, 60).collect()] == [60.0, 0.0, None]
    assert [r.year_c for r in prepare.center(df, "year").collect()] == [5, 0, None]
    terms = spark.createDataFrame([("borough_Queens",), ("hypercategory_Thai",)], "term string")
    assert [r.term for r in prepare.select_terms(terms, "term", "borough_").collect()] == ["Queens"]
    sel = prepare.select_columns(df, keep=["cuisine"], prefixes=["sc"], rename={"cuisine": "c"})
    assert sel.columns == ["c", "score"]

from quarry.plans.configs import parse_configs


def test_config_documents(spark):
    # made-up configuration documents, including broken ones
    docs = [
        (1, '{"experiment_name": "caf\\u00e9", "fit_gird": true, "eval_metric": "f1",\n'
            ' "model_monitor": {"evaluator": ["auc", "ks"], "threshold": "0.5", "is_vaild": false}}'),
        (2, '{"model_monitor": {"evaluator": [], "threshold": 0.65}, "fit_gird": "yes", "experiment_id": 7}'),
        (3, '{"experiment_name": "cut off", "model_monitor": {"evaluator": ["au'),
        (4, '{"experiment_name": "x"} trailing'),
        (5, '["not", "an", "object"]'),
    ]
    df = spark.createDataFrame(docs, "config_id long, doc string")
    good, bad = parse_configs(df)
    g = {r["config_id"]: r for r in good.collect()}
    assert set(g) == {1, 2}
    assert g[1]["experiment_name"] == "café" and g[1]["fit_gird"] is True and g[1]["threshold"] == 0.5
    assert g[1]["evaluators"] == ["auc", "ks"] and g[1]["is_vaild"] is False
    assert g[2]["evaluators"] == [] and g[2]["threshold"] == 0.65 and g[2]["fit_gird"] is None
    assert g[2]["experiment_id"] is None and g[2]["experiment_name"] is None
    assert sorted(r["config_id"] for r in bad.collect()) == [3, 4, 5]


def test_white_space_around_is_fine_and_anything_else_is_not(spark):
    one = '{"experiment_name": "a"}'
    docs = [f"\n\t{one}\r\n ", one + "}", f"{one} {one}", f"{one},{one}", one + "]", f"{one}] {one}", f"x{one}", "[1]", "", None]
    good, bad = parse_configs(spark.createDataFrame(list(enumerate(docs)), "config_id long, doc string"))
    assert [r.config_id for r in good.collect()] == [0]
    assert bad.count() == len(docs) - 1

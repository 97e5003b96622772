from collections import defaultdict

from cutpoint.plans import models

TREES = 5


def _curves(rows, key=None):
    curves = defaultdict(list)
    for r in rows:
        curves[getattr(r, key) if key else None].append(r)
    return {k: sorted(v, key=lambda r: r.point_no) for k, v in curves.items()}


def _check_curve(points):
    assert (points[0].fpr, points[0].tpr) == (0.0, 0.0)
    assert abs(points[-1].fpr - 1.0) < 1e-12 and abs(points[-1].tpr - 1.0) < 1e-12
    for a, b in zip(points, points[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr


def _area(points):
    return sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(points, points[1:]))


def test_confusion_counts_cover_each_models_test_rows(spark, sf001):
    summary = {r.model: r for r in models.model_comparison(spark, sf001, trees=TREES).collect()}
    counts = {r.model: r for r in models.model_confusion_counts(spark, sf001, trees=TREES).collect()}
    assert set(counts) == {"logistic", "random_forest", "gradient_boosting"}
    for name, c in counts.items():
        assert c.tn + c.fp + c.fn + c.tp == summary[name].n_test
        assert abs((c.tn + c.tp) / summary[name].n_test - summary[name].accuracy) < 1e-12


def test_model_roc_curves_and_areas(spark, sf001):
    summary = {r.model: r for r in models.model_comparison(spark, sf001, trees=TREES).collect()}
    curves = _curves(models.model_roc_points(spark, sf001, trees=TREES).collect(), "model")
    assert set(curves) == {"logistic", "random_forest", "gradient_boosting"}
    for name, pts in curves.items():
        _check_curve(pts)
        assert abs(_area(pts) - summary[name].auc) < 1e-9


def test_violation_roc_area_equals_model_auc(spark, sf001):
    auc = models.violation_model(spark, sf001).collect()[0].auc
    pts = _curves(models.violation_roc_points(spark, sf001).collect())[None]
    _check_curve(pts)
    assert abs(_area(pts) - auc) < 1e-9

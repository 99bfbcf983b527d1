import itertools

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import correlation
from panelcast.plans import profiling, shaping
from panelcast.sources.tables import MACRO_INDICATORS, SCHEMAS
from tests.brute_force import is_constant
from tests.support import assert_rows


def pearson(a, b):
    mask = ~np.isnan(a) & ~np.isnan(b)
    return mask.sum(), (
        None
        if is_constant(a[mask]) or is_constant(b[mask])
        else np.corrcoef(a[mask], b[mask])[0, 1]
    )


def test_column_profile(tables):
    orders = tables["store_orders"]
    fields = [field.split() for field in SCHEMAS["store_orders"].split(",")]
    expected = [
        (
            name,
            position,
            data_type,
            len(orders),
            orders[name].count(),
            orders[name].isna().sum(),
        )
        for position, (name, data_type) in enumerate(fields, start=1)
    ]
    assert_rows(tables.run(profiling.column_profile), expected)


def test_random_panel_preserves_mean_and_std_without_autocorrelation(tables):
    result = tables.run(shaping.random_panel).sort_values(["series_id", "month_date"])
    assert result.groupby("series_id").size().to_dict() == {
        key: len(y) for key, y in tables.monthly.items()
    }
    series = result.groupby("series_id")["observed"]
    std = series.transform("std", ddof=0)
    z = ((result.noise - series.transform("mean")) / std)[std > 1e-9]
    assert max(abs(z.mean()), abs(z.std() - 1), abs(z.autocorr())) < 4 / np.sqrt(len(z))


def test_traffic_quantiles_are_within_rank_error_bound(tables):
    groups = tables.readings.groupby(
        ["site_id", tables.readings.counted_at.dt.hour]
    ).vehicles
    result = tables.run(profiling.traffic_quantiles_approx).set_index(
        ["site_id", "hour_no"]
    )
    assert len(result) == groups.ngroups
    for key, values in groups:
        row, n = result.loc[key], len(values)
        assert (row.n, row.min_value, row.max_value) == (n, values.min(), values.max())
        assert row.min_value <= row.q25 <= row.q50 <= row.q75 <= row.max_value
        for quantile, estimate in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_macro_corr_matrix(tables):
    expected = []
    for economy, quarters in (
        tables["macro_quarters"].sort_values("quarter_end").groupby("economy_id")
    ):
        for a, b in itertools.combinations(sorted(MACRO_INDICATORS), 2):
            x = quarters[a].to_numpy()
            y = quarters[b].to_numpy()
            expected += [
                (economy, "level", a, b, *pearson(x, y)),
                (economy, "diff", a, b, *pearson(*np.diff([x, y]))),
            ]
    assert_rows(tables.run(profiling.macro_corr_matrix), expected)


@pytest.mark.parametrize("columns_per_block", [correlation.COLUMNS_PER_BLOCK, 1])
def test_keyword_correlation(tables, monkeypatch, columns_per_block):
    monkeypatch.setattr(correlation, "COLUMNS_PER_BLOCK", columns_per_block)
    expected = []
    for export_id, cells in tables.cells.groupby("export_id"):
        wide_df = cells.pivot_table(
            index="period_date", columns=["column_no", "keyword"], values="interest"
        )
        for a, b in itertools.combinations(wide_df.columns, 2):
            x = wide_df[a].to_numpy()
            y = wide_df[b].to_numpy()
            if pearson(x, y)[0]:
                expected.append(
                    (
                        export_id,
                        a[0],
                        b[0],
                        a[1],
                        b[1],
                        *pearson(x, y),
                        *pearson(*np.diff([x, y])),
                    )
                )
    assert_rows(tables.run(profiling.keyword_correlation), expected)


def test_similar_keywords_approx_is_close_to_exact_top_k(tables):
    wide_df = tables["search_interest"].pivot_table(
        index="week_date", columns="keyword", values="interest"
    )
    diffs = (
        wide_df.reindex(pd.date_range("2020-01-01", "2023-12-31", freq="W"))
        .dropna(axis=1)
        .diff()
    )
    exact_corr = diffs.loc[:, diffs.std() > 0].corr()
    result = tables.run(profiling.similar_keywords_approx)
    within_tolerance = []
    assert set(result.keyword) == set(exact_corr)
    for keyword, rows in result.sort_values("place").groupby("keyword"):
        exact_top_k = exact_corr[keyword].drop(keyword).nlargest(5)
        assert list(rows.place) == list(range(1, len(exact_top_k) + 1))
        assert rows.neighbour.is_unique and keyword not in set(rows.neighbour)
        assert list(zip(-rows.correlation, rows.neighbour)) == sorted(
            zip(-rows.correlation, rows.neighbour)
        )
        np.testing.assert_allclose(
            rows.correlation, exact_corr[keyword][rows.neighbour], atol=1e-12
        )
        within_tolerance += list(exact_top_k.to_numpy() - rows.correlation <= 0.05)
    assert np.mean(within_tolerance) >= 0.95

"""Test each modelling step against a brute-force NumPy reference, and the final scorecard on holdout accounts."""

import math
import random

import numpy as np
import pytest
from ledgerloom.plans.scorecard import development, queries, standard_card
from ledgerloom.plans.scorecard.card import Scorecard
from ledgerloom.plans.scorecard.features import (
    FEATURES,
    compute_account_features,
    pivot_statements_to_accounts,
    filter_labelled,
)
from ledgerloom.plans.scorecard.split import with_split
from ledgerloom.plans.scorecard.stability import build_stability_report
from ledgerloom.plans.scorecard.study import study_of
from ledgerloom.session import session_settings
from ledgerloom.sources.schemas import MONTHLY_AMOUNTS, MONTHLY_FLAGS
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versioned_table import VersionedTable
from tests.exhaustive import (
    assert_is_quantile,
    reference_chimerge,
    is_monotonic,
    exact_ks_and_auc,
    logit,
)
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    get_physical_plan,
    to_records,
    to_sorted_tuples,
    write_tables,
)


def make_account(account_id=1, **overrides):
    history = dict.fromkeys(MONTHLY_AMOUNTS, 0.0) | dict.fromkeys(MONTHLY_FLAGS, 0)
    return (
        {"account_id": account_id, "label": 0, "loan_amount": 100.0}
        | history
        | overrides
    )


def table(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def built_accounts(spark, tmp_path_factory):
    """Write synthetic accounts driven by a latent risk. A third share the same dormant history, and some are invalid."""
    rng, accounts = random.Random(8), []
    for account_id in range(1800):
        risk = rng.random()
        row = make_account(
            account_id,
            label=rng.choice(
                [None, 2] + [int(rng.random() < 0.05 + 0.7 * risk**2)] * 30
            ),
        )
        if account_id % 3:
            max_amounts = {"spend": 120 * risk, "payment": 130 - 100 * risk, "os": 150}
            row |= {
                name: round(rng.uniform(-5, max_amounts[name.partition("_")[0]]), 2)
                for name in MONTHLY_AMOUNTS
            }
            row |= {
                name: int(rng.random() < risk / 3 ** int(name[4]))
                for name in MONTHLY_FLAGS
            }
        else:
            row["label"] = int(rng.random() < 0.1)
        accounts.append(
            row
            | rng.choice(
                [{"loan_amount": 0.0}, {"loan_amount": None}, {"os_4": None}]
                + [{}] * 50
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("accounts"), behaviour_accounts=accounts
    )


@pytest.fixture(scope="module", params=["data", "built_accounts"])
def folder(request):
    return request.getfixturevalue(request.param)


# Boosting takes about 30 seconds regardless of dataset size.
with_single_dataset = pytest.mark.parametrize("folder", ["data"], indirect=True)


@pytest.fixture(scope="module")
def features(spark, folder):
    return table(queries.behaviour_features(spark, folder))


@pytest.fixture(scope="module")
def sample(features):
    return features[features["label"].isin([0, 1])]


@pytest.fixture(scope="module")
def weights(folder):
    encoded = run_reference_query("woe_encoded_accounts", folder).to_pandas()
    return encoded[encoded["label"].isin([0, 1])].rename(
        columns=lambda name: name.removesuffix("_woe")
    )


@pytest.fixture(scope="module")
def verdicts(folder, weights):
    bins = (
        run_reference_query("feature_woe_table", folder)
        .to_pandas()
        .eval("size = n_good + n_bad")
        .groupby("feature")
        .max()
    )
    rows = []
    is_correlated = weights[list(FEATURES)].corr().abs() > 0.7
    for rank, feature in enumerate(
        sorted(FEATURES, key=lambda name: (-round(bins["iv"][name], 9), name)), 1
    ):
        iv = float(bins["iv"][feature])
        status = "kept"
        correlated_with = []
        if iv < 0.02 or bins["size"][feature] > 0.95 * len(weights):
            status = "low_iv" if iv < 0.02 else "concentrated"
        elif correlated_with := [
            r["feature"]
            for r in rows
            if r["status"] == "kept" and is_correlated[r["feature"]][feature]
        ]:
            status = "correlated"
        selection = {
            "status": status,
            "dropped_by": correlated_with[0] if correlated_with else None,
        }
        rows.append({"feature": feature, "iv": iv, "iv_rank": rank} | selection)
    return rows


@pytest.fixture(scope="module")
def kept(verdicts):
    return [row["feature"] for row in verdicts if row["status"] == "kept"]


def fit_reference_model(weights, selected_features):
    """Fit a logistic regression and return each term's coefficient, standard error and p-value."""
    results = logit(
        np.column_stack([np.ones(len(weights)), weights[selected_features]]),
        weights["label"].to_numpy(),
    )
    return dict(zip(["intercept", *selected_features], np.transpose(results).tolist()))


def test_features_for_account_with_no_debt_and_multiple_delinquency_flags(spark):
    rows = [
        make_account(
            os_10=-5.0, payment_12=3.0, delq1_12=1, delq3_12=1, spend_12=0.00000005
        ),
        make_account(2, os_12=None),
    ]
    features_df = compute_account_features(
        make_dataframe(
            spark, "behaviour_accounts", [*rows, make_account(3, loan_amount=0.0)]
        )
    )
    columns = (
        "account_id",
        "max_delq_1m",
        "increase_urate_3m",
        "min_pay_12m",
        "avg_pay_3m",
        "max_urate_1m",
    )
    assert to_sorted_tuples(features_df, *columns) == [(1, 3, 1, 1.0, 1.0, 0.000000001)]


def test_monthly_statements_pivot_to_account_history(spark):
    account = make_account(label=1, os_0=7.0, spend_3=2.0, delq2_12=1, payment_5=None)
    measures = ("spend", "payment", "os", "delq1", "delq2", "delq3")
    statements = spark.createDataFrame(
        [
            (
                1,
                month,
                1,
                100.0,
                *(account.get(f"{measure}_{month}") for measure in measures),
            )
            for month in range(13)
        ],
        """account_id bigint, month_no int, label int, loan_amount double, spend double, payment double, os double,
        delq1 int, delq2 int, delq3 int""",
    )
    assert_same_rows(pivot_statements_to_accounts(statements), [account])


def test_credit_limit_filter_is_pushed_down(spark, data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        assert "GreaterThan(loan_amount,0.0)" in get_physical_plan(
            queries.behaviour_features(spark, data)
        )


def test_stability_report_handles_empty_bins_in_new_population(
    spark, built_accounts, tmp_path
):
    accounts = read_table(spark, built_accounts, "behaviour_accounts")
    card = table(
        standard_card.build_approved_scorecard(accounts).save(spark, str(tmp_path))
    ).sort_values("bin")
    populations = {
        "base": accounts,
        "new": accounts.where("account_id % 3 = 0 OR account_id < 3"),
    }
    report = table(
        build_stability_report(str(tmp_path), *populations.values())
    ).sort_values("bin")
    assert len(report) == len(card) and (report["n_new"] == 0).any()

    samples = {
        population: table(compute_account_features(df))
        for population, df in populations.items()
    }
    for feature, bins in card.groupby("feature"):
        feature_report = report[report["feature"] == feature]
        for population, sample in samples.items():
            bin_indices = np.searchsorted(bins["upper_cut"][:-1], sample[feature])
            bad_rates = (
                sample["label"]
                .where(sample["label"] < 2)
                .groupby(bin_indices)
                .mean()
                .reindex(range(len(bins)))
            )
            assert (
                feature_report[f"n_{population}"].tolist()
                == np.bincount(bin_indices, minlength=len(bins)).tolist()
            )
            assert feature_report[f"{population}_bad_rate"].to_numpy() == pytest.approx(
                bad_rates.to_numpy(), nan_ok=True
            )
        counts = feature_report[["n_base", "n_new"]].to_numpy().T
        base_share, new_share = (counts + 0.5 * (counts.min(axis=0) == 0)) / counts.sum(
            axis=1, keepdims=True
        )
        assert feature_report["psi"].to_numpy() == pytest.approx(
            (new_share - base_share) @ np.log(new_share / base_share)
        )
    assert (
        table(build_stability_report(str(tmp_path), accounts, accounts.limit(0)))["psi"]
        .isna()
        .all()
    )


def test_split_is_unbiased_and_independent_of_partitioning(spark, folder):
    accounts = read_table(spark, folder, "behaviour_accounts")
    split_df = queries.account_train_test_split(spark, folder)
    assert_same_rows(
        split_df, with_split(accounts.repartition(5)).select(split_df.columns)
    )
    split = table(split_df).sort_values("account_id")
    midpoint = len(split) // 2
    for subset in (
        split,
        split[:midpoint],
        split[midpoint:],
        *(group for _, group in split.groupby("label", dropna=False)),
    ):
        assert (subset["split"] == "train").mean() == pytest.approx(
            0.7, abs=2 / math.sqrt(len(subset))
        )


def test_correlations(spark, folder, features):
    matrix = features[list(FEATURES)].corr()
    expected = sorted(
        (a, b, pytest.approx(matrix[a][b], abs=1e-10))
        for a in FEATURES
        for b in FEATURES
        if a < b
    )
    assert to_sorted_tuples(queries.feature_correlations(spark, folder)) == expected


def test_percentile_cuts(spark, folder, features):
    cuts = to_sorted_tuples(queries.feature_percentile_cuts(spark, folder))
    assert len(cuts) == 20 * 99
    for feature, percentile, cut in cuts:
        assert_is_quantile(cut, features[feature].to_numpy(), percentile)


def test_chimerge_and_monotonic_bins_match_reference(
    spark, folder, sample, many_partitions
):
    expected_chimerge, expected_monotonic = [], []
    for feature in (feature for feature in FEATURES if sample[feature].nunique() > 5):
        for max_bins in (5, 4, 3, 2):
            bins = reference_chimerge(
                sample[feature].to_numpy(), sample["label"].to_numpy(), max_bins
            )
            rows = [
                {
                    "feature": feature,
                    "bin": bin_index,
                    "max_bins": max_bins,
                    "upper_cut": cut if cut < bins[-1][0] else None,
                }
                | {
                    "n_good": n_good,
                    "n_bad": n_bad,
                    "bad_rate": n_bad / (n_good + n_bad),
                }
                for bin_index, (cut, n_good, n_bad) in enumerate(bins)
            ]
            expected_chimerge += [
                {c: row[c] for c in row if c not in ("max_bins", "bad_rate")}
                for row in rows
                if max_bins == 5
            ]
            if is_monotonic(bins):
                expected_monotonic += rows
                break
    assert any(row["max_bins"] < 5 for row in expected_monotonic)
    assert_same_rows(
        queries.chimerge_bins(spark, folder), expected_chimerge, tolerance=0
    )
    assert_same_rows(
        queries.monotone_bins(spark, folder), expected_monotonic, tolerance=0
    )


def test_approximate_ks_and_accuracy_ratios(spark, folder, sample):
    goods = sample[sample["label"] == 0]
    bads = sample[sample["label"] == 1]
    expected = []
    for feature in FEATURES:
        ks, auc = exact_ks_and_auc(bads[feature].to_numpy(), goods[feature].to_numpy())
        expected.append(
            {
                "feature": feature,
                "n_good": len(goods),
                "n_bad": len(bads),
                "ks": ks,
                "ar": 2 * auc - 1,
            }
        )
    assert_same_rows(
        queries.feature_ks_ar_approx(spark, folder), expected, tolerance=0.004
    )


def test_sample_without_signal_yields_intercept_only_scorecard(spark, tmp_path):
    accounts = make_dataframe(
        spark,
        "behaviour_accounts",
        [make_account(i, label=int(i == 0)) for i in range(5)],
    )
    with study_of(
        filter_labelled(standard_card.bin_accounts(accounts)), FEATURES
    ) as study:
        model = study.final_model()
    assert model.coef == {"intercept": pytest.approx(math.log(1 / 4))}
    assert Scorecard(model.coef["intercept"], []).save(spark, str(tmp_path)).isEmpty()
    assert (
        to_sorted_tuples(Scorecard.load(spark, str(tmp_path)).score(accounts), "score")
        == [(pytest.approx(600),)] * 5
    )


@with_single_dataset
def test_scorecard_fits_training_set_and_generalises_to_holdout(
    spark, folder, features, tmp_path
):
    card = table(queries.scorecard_build(spark, folder, str(tmp_path))).sort_values(
        ["feature", "bin"]
    )
    accounts = features.merge(
        table(queries.account_train_test_split(spark, folder))[["account_id", "split"]]
    )
    is_training = (accounts["split"] == "train") & accounts["label"].isin([0, 1])
    encoded = accounts[["account_id", "label"]].copy()
    labels = accounts["label"][is_training].to_numpy()

    for feature, bins in card.groupby("feature"):
        bin_indices = np.searchsorted(bins["upper_cut"][:-1], accounts[feature])
        encoded[feature] = bins["woe"].to_numpy()[bin_indices]
        n_good, n_bad = (
            np.bincount(bin_indices[is_training], labels == label) for label in (0, 1)
        )
        good_share = n_good / n_good.sum()
        bad_share = n_bad / n_bad.sum()
        assert (bins["n_good"].tolist(), bins["n_bad"].tolist()) == (
            n_good.tolist(),
            n_bad.tolist(),
        )
        assert bins["lower_cut"].tolist()[1:] == bins["upper_cut"].tolist()[:-1]
        assert bins["woe"].to_numpy() == pytest.approx(np.log(good_share / bad_share))
        assert bins["iv"].to_numpy() == pytest.approx(
            (good_share - bad_share) @ bins["woe"].to_numpy()
        )
        assert (
            len(bins) <= 5
            and min(n_good + n_bad) >= 0.05 * len(labels)
            and is_monotonic(zip(n_good, n_good, n_bad))
        )

    model = card.groupby("feature").first()
    selected_features = list(model.index)
    reference_fit = fit_reference_model(encoded[is_training], list(model.index))
    assert [card["intercept"].max(), *model["coef"]] == pytest.approx(
        [coef for coef, _, _ in reference_fit.values()]
    )
    assert model["p_value"].max() <= 0.1 and model["iv"].min() >= 0.02
    assert (
        np.abs(
            encoded[is_training][selected_features].corr()
            - np.eye(len(selected_features))
        ).max(axis=None)
        <= 0.7
    )

    holdout = encoded[accounts["split"] == "test"].sort_values("account_id")
    scored = table(development.validate_scorecard(spark, str(tmp_path))).sort_values(
        "account_id"
    )
    log_odds = (
        card["intercept"].max()
        + holdout[selected_features].to_numpy() @ model["coef"].to_numpy()
    )
    assert scored["account_id"].tolist() == holdout["account_id"].tolist()
    assert scored["score"].to_numpy() == pytest.approx(
        500 - 50 / math.log(2) * log_odds
    )

    def read_report(name):
        return to_records(VersionedTable(spark, f"{tmp_path}/{name}").read())

    ks, auc = exact_ks_and_auc(
        *(
            scored["score"][scored["label"] == label].round(6).to_numpy()
            for label in (0, 1)
        )
    )
    assert min(ks, 2 * auc - 1) > 0.3
    assert [
        (r["ks"], r["auc"], r["is_usable"]) for r in read_report("test_separation")
    ] == [pytest.approx((ks, auc, True))]
    risk = (
        encoded[is_training][selected_features].to_numpy() @ model["coef"].to_numpy()
    ).round(9)
    expected = exact_ks_and_auc(risk[labels == 1], risk[labels == 0])
    assert [(r["ks"], r["auc"]) for r in read_report("train_separation")] == [
        pytest.approx(expected)
    ]
    assert sum(band["accounts"] for band in read_report("test_histogram")) == len(
        scored
    )
    assert (
        {r["feature"] for r in read_report("inflation")}
        == {r["feature"] for r in read_report("signs")}
        >= set(selected_features)
    )


def test_scorecard_trained_on_synthetic_accounts_separates_holdout_classes(
    spark, built_accounts
):
    scored = table(queries.scorecard_holdout_scoring(spark, built_accounts))
    holdout = with_split(queries.behaviour_features(spark, built_accounts)).where(
        "split = 'test'"
    )
    assert sorted(scored["account_id"]) == [
        account_id for (account_id,) in to_sorted_tuples(holdout, "account_id")
    ]
    assert scored["score"].notna().all() and scored["label"].isna().any()
    ks, auc = exact_ks_and_auc(
        *(scored["score"][scored["label"] == label].to_numpy() for label in (0, 1))
    )
    assert min(ks, 2 * auc - 1) > 0.3

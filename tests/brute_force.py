"""Brute-force reference implementations of models and percentiles in pandas and NumPy."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

NUMERIC = ["production", "area", "temperature"]
CATEGORICAL = ["country", "crop"]


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def labelled_rows(data_dir: str) -> pd.DataFrame:
    def hash_doc_ids(salt: str) -> pd.Series:
        digests = df.doc_id.map(
            lambda key: hashlib.md5(f"{salt}{key}".encode()).hexdigest()
        )
        return digests.map(lambda digest: int(digest[:8], 16))

    df = read(data_dir, "crop_data").dropna(subset=CATEGORICAL)
    df = df[np.isfinite(df[[*NUMERIC, "yield"]]).all(axis=1)]
    split = np.where(hash_doc_ids("42:") % 100 < 80, "train", "test")
    return df.assign(split=split, fold=hash_doc_ids("fold42:") % 3)


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.split == "train"], df[df.split == "test"]


def read_scorable_requests(data_dir: str) -> pd.DataFrame:
    requests = read(data_dir, "yield_requests").drop_duplicates("request_id")
    return requests[np.isfinite(requests[NUMERIC]).all(axis=1)]


def percentile(values, percent: int) -> float:
    return sorted(values)[max(1, -(-percent * len(values) // 100)) - 1]


def trim_outliers(df: pd.DataFrame) -> pd.DataFrame:
    q1 = percentile(df["yield"], 25)
    q3 = percentile(df["yield"], 75)
    in_bounds = df["yield"].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    df = df[in_bounds & (df["yield"] > 0)]
    for name in NUMERIC:
        in_bounds = df[name].between(percentile(df[name], 5), percentile(df[name], 95))
        df = df[in_bounds & (df[name] > 0)]
    return df


@dataclass
class ReferenceLinearModel:
    intercept: float
    coefficients: pd.Series

    def predict(self, df: pd.DataFrame) -> pd.Series:
        feature_names = self.coefficients.index
        features = _design(df, CATEGORICAL, feature_names.intersection(df.columns))
        features = features.reindex(columns=feature_names, fill_value=0)
        return features @ self.coefficients + self.intercept


def fit(
    df: pd.DataFrame,
    reg: float = 0.01,
    mix: float = 0.0,
    labels=CATEGORICAL,
    numeric=NUMERIC,
) -> ReferenceLinearModel:
    """Fit an elastic net on the full design matrix using accelerated proximal gradient descent."""
    x, y = _design(df, labels, numeric), df["yield"]
    coefficients = pd.Series(0.0, index=x.columns)
    non_constant = x.loc[:, x.min() < x.max()]
    if y.min() < y.max() and non_constant.size:
        z = ((non_constant - non_constant.mean()) / non_constant.std(ddof=0)).to_numpy()
        hessian = z.T @ z / len(z) + np.eye(z.shape[1]) * reg * (1 - mix) / y.std(
            ddof=0
        )
        weights = _coordinate_descent(
            hessian, z.T @ (y - y.mean()).to_numpy() / len(z), reg * mix
        )
        coefficients[non_constant.columns] = weights / non_constant.std(ddof=0)
    return ReferenceLinearModel(y.mean() - x.mean() @ coefficients, coefficients)


def fold_errors(train_df: pd.DataFrame, reg: float, mix: float) -> list[float]:
    splits = [
        (train_df[train_df.fold != k], train_df[train_df.fold == k]) for k in range(3)
    ]
    return [
        metrics(val_df, fit(fit_df, reg, mix).predict(val_df))[0]
        for fit_df, val_df in splits
    ]


def metrics(
    df: pd.DataFrame, predictions: pd.Series
) -> tuple[float, float, float | None]:
    """Return RMSE, MAE and R2. R2 is None if the target is constant."""
    y = df["yield"]
    errors = y - predictions[y.index]
    r2 = 1 - (errors**2).mean() / y.var(ddof=0) if y.min() < y.max() else None
    return np.sqrt((errors**2).mean()), errors.abs().mean(), r2


def crop_mean_rmse(train_df: pd.DataFrame, eval_df: pd.DataFrame) -> float:
    means = eval_df.crop.map(train_df.groupby("crop")["yield"].mean())
    return metrics(eval_df, means.fillna(train_df["yield"].mean()))[0]


def group_rows(df: pd.DataFrame, *columns: str):
    """Group rows by `columns` without pandas `groupby`, which truncates keys at a NUL character."""
    indices_by_key = {}
    for i, key in enumerate(zip(*(df[name].tolist() for name in columns))):
        indices_by_key.setdefault(key, []).append(i)
    return [(key, df.iloc[indices]) for key, indices in indices_by_key.items()]


def _design(df: pd.DataFrame, labels: list[str], numeric: list[str]) -> pd.DataFrame:
    indicators = {
        f"{name}={category}": [float(value == category) for value in column]
        for name in labels
        for column in [df[name].tolist()]
        for category in set(column) - {None}
    }
    return df[numeric].join(pd.DataFrame(indicators, index=df.index))


def _coordinate_descent(
    hessian: np.ndarray, linear_term: np.ndarray, l1: float
) -> np.ndarray:
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    w = np.zeros_like(linear_term)
    lookahead = np.zeros_like(linear_term)
    momentum_steps = 0
    for _ in range(200_000):
        w_step = lookahead - step_size * (hessian @ lookahead - linear_term)
        w_next = np.sign(w_step) * np.maximum(np.abs(w_step) - step_size * l1, 0)
        if np.abs(w_next - lookahead).max() < 1e-14 * max(1.0, np.abs(w_next).max()):
            return w_next
        momentum_steps = (
            0 if (lookahead - w_next) @ (w_next - w) > 0 else momentum_steps + 1
        )
        w, lookahead = w_next, w_next + momentum_steps / (momentum_steps + 3) * (
            w_next - w
        )
    raise AssertionError("The descent did not converge.")

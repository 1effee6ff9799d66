"""Read and write factor models."""

from __future__ import annotations

from reachgraph.operators.factors import FactorModel
from reachgraph.sources.store import TableChange, Store, Table

USER_FACTORS = Table(
    "users", "user_id bigint, bias double, features array<double>", ("user_id",)
)
ITEM_FACTORS = Table(
    "items", "item_id bigint, bias double, features array<double>", ("item_id",)
)

_MODEL_PARAMS = ("rank", "mean", "lowest", "highest")


def write_factor_model(
    store: Store, model: FactorModel, *extra_changes: TableChange
) -> FactorModel:
    """Overwrite the model and apply ``extra_changes`` in one commit; return the stored model."""
    factor_changes = USER_FACTORS.replace(model.users), ITEM_FACTORS.replace(
        model.items
    )
    store.commit(
        *factor_changes,
        *extra_changes,
        marks={name: getattr(model, name) for name in _MODEL_PARAMS},
    )
    return read_factor_model(store)


def read_factor_model(store: Store) -> FactorModel:
    if "rank" not in store.marks:
        raise FileNotFoundError(f"No factor model has been stored under {store.path}.")
    model_params = {name: store.marks[name] for name in _MODEL_PARAMS}
    return FactorModel(
        store.read(USER_FACTORS), store.read(ITEM_FACTORS), **model_params
    )

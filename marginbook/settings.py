"""Load business rules and the tracker's source configuration from a settings file.

The file is TOML with two optional tables. ``[policy]`` takes the fields of :class:`Policy`, and
``[warehouse]`` takes the fields of :class:`Warehouse`.
"""

import tomllib
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path
from typing import Any, Self

from marginbook.errors import SettingsError
from marginbook.policy import DEFAULT_POLICY, FinancingRate, Policy
from marginbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Settings:
    """Parsed settings. If ``warehouse`` is not set, the tracker is read from the source folder."""

    policy: Policy = DEFAULT_POLICY
    warehouse: Warehouse | None = None

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a settings file, rejecting unknown keys to catch typos."""
        try:
            config = tomllib.loads(Path(path).read_text("utf-8"), parse_float=Decimal)
            config["policy"] = _policy(config.get("policy", {}))
            if "warehouse" in config:
                config["warehouse"] = Warehouse(**config["warehouse"])
            return cls(**config)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"cannot use the settings in {path}: {error}"
            ) from error


def _policy(config: dict[str, Any]) -> Policy:
    if "financing_rates" in config:
        config["financing_rates"] = [
            FinancingRate(**rate) for rate in config["financing_rates"]
        ]
    tuple_fields = {
        key: tuple(value) for key, value in config.items() if isinstance(value, list)
    }
    policy = Policy(**config | tuple_fields)
    for key in config:
        expected = type(getattr(DEFAULT_POLICY, key))
        if not isinstance(
            getattr(policy, key), Decimal | int if expected is Decimal else expected
        ):
            raise TypeError(f"policy.{key} has a value of the wrong type")
    return policy

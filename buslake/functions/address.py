"""Street-address fields from reverse-geocoder answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buslake.functions.documents import STRICT_JSON, single_value

# Address keys read from the answer, with the order in which they stand in for each other.
STREET_KEYS = ["road", "pedestrian", "footway"]
NEIGHBOURHOOD_KEYS = ["suburb", "neighbourhood"]
CITY_KEYS = ["city", "town", "village"]

ADDRESS_COLUMNS = ["endereco_logradouro", "endereco_bairro", "endereco_cidade",
                   "endereco_uf", "endereco_cep"]

_KEYS = STREET_KEYS + NEIGHBOURHOOD_KEYS + CITY_KEYS + ["state", "postcode"]
ANSWER_SCHEMA = "struct<address:struct<" + ",".join(f"{k}:string" for k in _KEYS) + ">>"


def _first_filled(addr: Column, keys: list[str]) -> Column:
    """First non-empty key; the last option is kept even when empty."""
    parts = [F.nullif(addr.getField(k), F.lit("")) for k in keys[:-1]]
    return F.coalesce(*parts, addr.getField(keys[-1]))


def _address(response: Column | str) -> Column:
    resp = F.col(response) if isinstance(response, str) else response
    return F.when(single_value(resp), F.from_json(resp, ANSWER_SCHEMA, STRICT_JSON)).getField("address")


def has_address(response: Column | str) -> Column:
    """True for one JSON answer with an address object, even an empty one."""
    return _address(response).isNotNull()


def address_fields(response: Column | str) -> list[Column]:
    """The five address columns of a JSON answer, NULL when it has no address object."""
    addr = _address(response)
    return [
        _first_filled(addr, STREET_KEYS).alias("endereco_logradouro"),
        _first_filled(addr, NEIGHBOURHOOD_KEYS).alias("endereco_bairro"),
        _first_filled(addr, CITY_KEYS).alias("endereco_cidade"),
        addr.getField("state").alias("endereco_uf"),
        addr.getField("postcode").alias("endereco_cep"),
    ]

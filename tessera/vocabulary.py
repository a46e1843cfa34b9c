"""Fixed vocabulary of the card-market report.

These values must match the report and the model built from it, so they are
written out plainly here, once, and imported everywhere else.
"""

from __future__ import annotations

# Report-line (subcuenta) codes of the concept list: 5 to 90 in steps of 5, then 110 and 115.
CONCEPT_CODES: tuple[int, ...] = tuple(range(5, 95, 5)) + (110, 115)

# Report-line codes whose value counts cards or transactions instead of pesos.
COUNT_CODES: tuple[int, ...] = (5, 10, 15, 20, 25, 30, 110, 115)

# Report-line codes of purchase amounts.
PURCHASE_CODES: tuple[int, ...] = (35, 45, 55)

# Institution types of the regulator's list: code and name.
ENTITY_TYPES: tuple[tuple[int, str], ...] = (
    (1, "Bancos Comerciales"),
    (4, "Compañías de Financiamiento"),
    (32, "Cooperativas Financieras"),
    (118, "Redes de Procesamiento, Pagos y Servicios"),
)

# Metric types: id, name, unit and description.
METRICS: tuple[tuple[int, str, str, str], ...] = (
    (1, "Monto financiero", "Pesos (COP)", "Valores monetarios absolutos (Saldos, comisiones, tasas)"),
    (2, "Cantidad / Conteo", "Unidades", "Conteos físicos (Número de tarjetas, transacciones)"),
)

# Declared text lengths of the dimension columns, in characters.
MAX_LENGTHS: dict[str, int] = {
    "nombre_tipo_entidad": 100,
    "tipo_metrica": 50,
    "medida": 50,
    "metrica_descripcion": 255,
}

# Lower-case Spanish weekday names, Sunday first (Spark's dayofweek numbering).
WEEKDAYS_ES: tuple[str, ...] = ("domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado")

# Lower-case Spanish month names, January first.
MONTHS_ES: tuple[str, ...] = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)

# Roles of the risk-role table.
PORTFOLIO_ROLE = "cartera"
IMPAIRMENT_ROLE = "deterioro"

# Report key: one institution, unit, report line and cut-off.
REPORT_KEY: tuple[str, ...] = ("codigoentidad", "cod_uca", "subcuenta", "fechacorte")

# Names of the seven published star tables, fact first.
STAR_TABLES: tuple[str, ...] = (
    "fact_tarjetas_credito_debito",
    "dim_tipo_entidad",
    "dim_nombre_entidad",
    "dim_uca",
    "dim_descripcion",
    "dim_metrica",
    "dim_fecha",
)

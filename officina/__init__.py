"""officina: Spark jobs that turn raw drug-catalogue data (an N-Triples dump,
monthly Windows-1252 price lists, composition, product and class tables) into
clean tables, audits and decision-tree class predictions."""

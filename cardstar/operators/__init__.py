"""DataFrame operators: flattening, conforming, rules, SCD1, SCD2 and fact linking."""

-- What a hash key holds in place of a null field.
SELECT '_dbt_utils_surrogate_key_null_'

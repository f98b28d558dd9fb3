"""Test each built-in query against reference SQL, a brute-force result or its error bound."""

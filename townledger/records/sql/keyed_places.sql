FROM place_dimension JOIN build_match_keys USING (nome)

SELECT ano, cod_mun6, nat_jur, remun_dez, remun_med FROM cleaned_jobs WHERE kept

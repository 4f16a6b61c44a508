SELECT competencia AS period FROM benefits UNION SELECT mes_competencia FROM instalments

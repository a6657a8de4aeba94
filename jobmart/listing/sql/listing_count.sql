SELECT count(*) AS total FROM vacantes WHERE departamento = 'Altamirá'

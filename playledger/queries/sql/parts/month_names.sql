['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho',
 'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro']
